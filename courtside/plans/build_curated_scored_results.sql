WITH {curated}
SELECT * FROM scored
