SELECT raw.ev_type AS raw_text, clean.ev_type, count(*) AS deliveries
FROM feed_records raw JOIN ${cleaned_feed} clean USING (seq)
GROUP BY ALL
