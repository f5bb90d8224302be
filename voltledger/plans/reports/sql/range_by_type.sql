-- The mean is rounded in whole hundredths, since avg() would pass through a double.
SELECT ev_type,
       count(*) AS vehicles,
       try_cast(sign(sum(electric_range))
                * ((200 * abs(sum(electric_range)) + count(*)) // (2 * count(*)))::BIGINT * 0.01
                AS DECIMAL(10, 2)) AS avg_electric_range,
       median(electric_range::DOUBLE) AS median_range
FROM registrations
WHERE electric_range IS NOT NULL
  AND ev_type IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)')
GROUP BY ALL
ORDER BY ALL
