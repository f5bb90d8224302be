WITH exported AS (
    SELECT * EXCLUDE (file_id, record_no, faults) FROM ${cleaned_exports}
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY file_id DESC, record_no DESC) = 1
), fed AS (
    SELECT * EXCLUDE (seq, load_id, updated_at, faults) FROM ${cleaned_feed}
    QUALIFY seq = max(seq) OVER (PARTITION BY dol_vehicle_id)
)
SELECT column_name,
       count(*) FILTER (in_exports IS NOT DISTINCT FROM in_feed) AS agreeing,
       count(*) FILTER (in_exports <> in_feed) AS differing,
       count(in_exports) FILTER (in_feed IS NULL) AS only_in_exports,
       count(in_feed) FILTER (in_exports IS NULL) AS only_in_feed
FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM exported)
      UNPIVOT INCLUDE NULLS (in_exports FOR column_name IN (COLUMNS(* EXCLUDE (dol_vehicle_id)))))
JOIN (FROM (SELECT COLUMNS(*)::VARCHAR FROM fed)
      UNPIVOT INCLUDE NULLS (in_feed FOR column_name IN (COLUMNS(* EXCLUDE (dol_vehicle_id)))))
USING (dol_vehicle_id, column_name)
GROUP BY column_name
