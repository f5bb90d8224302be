WITH merged AS (
    SELECT unnest(ifnull(place, {state: state, county: county}))
    FROM registrations
    FULL JOIN (SELECT dol_vehicle_id, arg_max({state: state, county: county}, seq) AS place
               FROM feed_records
               GROUP BY dol_vehicle_id, if(dol_vehicle_id IS NULL, seq, 0)) USING (dol_vehicle_id)
)
FROM (WITH registrations AS (FROM merged) FROM ${top_counties})
