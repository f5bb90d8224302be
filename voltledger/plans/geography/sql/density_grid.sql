SELECT cells_per_degree, lat_cell, lon_cell, sum(n)::BIGINT AS vehicles, sum(n_bev)::BIGINT AS bev,
       first(make ORDER BY n DESC, make) FILTER (make IS NOT NULL) AS top_make
FROM (SELECT cells_per_degree, make, count(*) AS n,
             count(*) FILTER (ev_type = 'Battery Electric Vehicle (BEV)') AS n_bev,
             floor(latitude * cells_per_degree)::INTEGER AS lat_cell,
             floor(longitude * cells_per_degree)::INTEGER AS lon_cell
      FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM ${located_vehicles})
      GROUP BY ALL)
GROUP BY ALL
