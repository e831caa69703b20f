-- Each event once, cleaned.
SELECT DISTINCT * FROM clean_deliveries
