-- Only raw rows loaded before this time are read.
SELECT TIMESTAMP 'infinity' AS loaded_before
