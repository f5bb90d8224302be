SELECT unnest(['id_present', 'id_unique', 'key_unique', 'type_known']) AS constraint_name,
       unnest([count(*) - count(id),
               count(id) - count(DISTINCT id),
               count(dol_vehicle_id) - count(DISTINCT dol_vehicle_id),
               count(*) FILTER (ev_type NOT IN ('Battery Electric Vehicle (BEV)',
                                                'Plug-in Hybrid Electric Vehicle (PHEV)'))]) AS violations
FROM registrations
