SELECT raw.base_msrp AS raw_text, clean.base_msrp, count(*) AS deliveries
FROM feed_records raw JOIN ${cleaned_feed} clean USING (seq)
GROUP BY ALL
