SELECT geocoded_column AS raw_text, latitude, longitude, count(*) AS deliveries
FROM feed_records JOIN ${cleaned_feed} USING (seq)
GROUP BY ALL
