-- Earliest version of each reading id.
SELECT UNNEST(arg_min(o, loaded_at)) FROM observations o GROUP BY obs_id
