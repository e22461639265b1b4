-- Whether the column "sentiment" holds one of the three labels.
coalesce(sentiment IN ('negative', 'neutral', 'positive'), false)
