SELECT load_id, any_value(created_at) AS loaded_at, count(*) AS records,
       count(*) FILTER (faults <> '') AS invalid_records,
       first('record ' || seq || ' has invalid ' || faults ORDER BY seq) FILTER (faults <> '') AS reason
FROM ${offered_feed}
GROUP BY load_id
