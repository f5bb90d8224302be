SELECT DISTINCT seq, raw.load_id, raw.dol_vehicle_id, raw.ev_type AS raw_type, clean.ev_type AS cleaned_type
FROM feed_records raw JOIN ${cleaned_feed} clean USING (seq)
WHERE contains(faults, 'ev_type')
