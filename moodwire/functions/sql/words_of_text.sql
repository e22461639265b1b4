-- The words of the column "text".
regexp_extract_all(lower(coalesce(text, '')), '(?:[^ \t\n[:punct:]]|'')+')
