-- Values of a reading that differ from its version just before; rows that arrived together are one version.
WITH versions AS (
  SELECT obs_id, loaded_at,
    MAX(temp)::DOUBLE AS temp, MAX(rain)::DOUBLE AS rain, MAX(snow)::DOUBLE AS snow, MAX(cloud_cover_total)::DOUBLE AS cloud_cover_total,
    MAX(cloud_cover_lowmiddle)::DOUBLE AS cloud_cover_lowmiddle, MAX(cloud_lowest)::DOUBLE AS cloud_lowest, MAX(humidity)::DOUBLE AS humidity,
    MAX(wind_speed)::DOUBLE AS wind_speed, MAX(pressure_local)::DOUBLE AS pressure_local, MAX(pressure_sea)::DOUBLE AS pressure_sea,
    MAX(pressure_vaper)::DOUBLE AS pressure_vaper, MAX(dew_point)::DOUBLE AS dew_point
  FROM observations GROUP BY obs_id, loaded_at
), single AS (
  SELECT obs_id, loaded_at, unnest([
    {'measure': 'temp', 'value': temp}, {'measure': 'rain', 'value': rain}, {'measure': 'snow', 'value': snow},
    {'measure': 'cloud_cover_total', 'value': cloud_cover_total}, {'measure': 'cloud_cover_lowmiddle', 'value': cloud_cover_lowmiddle},
    {'measure': 'cloud_lowest', 'value': cloud_lowest}, {'measure': 'humidity', 'value': humidity}, {'measure': 'wind_speed', 'value': wind_speed},
    {'measure': 'pressure_local', 'value': pressure_local}, {'measure': 'pressure_sea', 'value': pressure_sea},
    {'measure': 'pressure_vaper', 'value': pressure_vaper}, {'measure': 'dew_point', 'value': dew_point}
  ], recursive := true) FROM versions
)
SELECT obs_id, loaded_at AS changed_at, measure, before AS old_value, value AS new_value
FROM (
  SELECT *, LAG(value) OVER w AS before, ROW_NUMBER() OVER w AS version
  FROM single WINDOW w AS (PARTITION BY obs_id, measure ORDER BY loaded_at)
) WHERE version > 1 AND value IS DISTINCT FROM before
