-- Latest version of each reading id.
SELECT UNNEST(arg_max(o, loaded_at)) FROM observations o GROUP BY obs_id
