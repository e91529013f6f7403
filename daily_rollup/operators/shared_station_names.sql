-- Register rows whose name another station id also has.
SELECT branch_name, station_id, opened_on, closed_on FROM stations
QUALIFY COUNT(*) OVER (PARTITION BY branch_name) >= 2
