SELECT field_name, raw_text, value, count(*) AS deliveries
FROM (SELECT unnest(['model_year', 'electric_range']) AS field_name,
             unnest([raw.model_year, raw.electric_range]) AS raw_text,
             unnest([clean.model_year, clean.electric_range]) AS value
      FROM feed_records raw JOIN ${cleaned_feed} clean USING (seq))
GROUP BY ALL
