SELECT trip_id, fleet_id, list_select(rule_names, broken) AS reasons FROM judged_trips WHERE len(broken) > 0
