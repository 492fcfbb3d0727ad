SELECT site, weekday,
    count(*) FILTER (clock <= '03:00:00') AS band_00,
    count(*) FILTER (clock BETWEEN '03:01:00' AND '06:00:00') AS band_03,
    count(*) FILTER (clock BETWEEN '06:01:00' AND '09:00:00') AS band_06,
    count(*) FILTER (clock BETWEEN '09:01:00' AND '12:00:00') AS band_09,
    count(*) FILTER (clock > '12:00:00' AND clock <= '15:00:00') AS band_12,
    count(*) FILTER (clock BETWEEN '15:01:00' AND '18:00:00') AS band_15,
    count(*) FILTER (clock BETWEEN '18:01:00' AND '21:00:00') AS band_18,
    count(*) FILTER (clock BETWEEN '21:01:00' AND '23:59:00') AS band_21,
    count(*) - band_00 - band_03 - band_06 - band_09 - band_12 - band_15 - band_18 - band_21
        AS unbanded
FROM (SELECT *, event_ts::TIME AS clock FROM violating WHERE event_ts IS NOT NULL)
GROUP BY site, weekday
