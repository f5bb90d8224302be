WITH latest AS (
    SELECT dol_vehicle_id,
           arg_max([ifnull(electric_utility, 'Unknown'), ifnull(county, 'Unknown')], seq) AS offered
    FROM feed_records
    GROUP BY dol_vehicle_id, if(dol_vehicle_id IS NULL, seq, 0)
), merged AS (
    SELECT stored, ifnull(offered, stored) AS final
    FROM (SELECT dol_vehicle_id,
                 [ifnull(electric_utility, 'Unknown'), ifnull(county, 'Unknown')] AS stored
          FROM registrations)
    FULL JOIN latest USING (dol_vehicle_id)
)
SELECT pair[1] AS electric_utility, pair[2] AS county,
       count(*) FILTER (NOT afterwards) AS n_before,
       count(*) FILTER (afterwards AND changed) AS arrived,
       count(*) FILTER (NOT afterwards AND changed) AS departed,
       count(*) FILTER (afterwards) AS n_after
FROM (SELECT unnest([stored, final]) AS pair, unnest([false, true]) AS afterwards,
             stored IS DISTINCT FROM final AS changed
      FROM merged)
WHERE pair IS NOT NULL
GROUP BY ALL
