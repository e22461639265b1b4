-- The column "shown" to one decimal. Only quarters lie exactly halfway; they go away from zero.
printf('%.1f', shown + CASE WHEN shown * 4 = floor(shown * 4) THEN sign(shown) * 0.01 ELSE 0 END)
