SELECT received_month, rule_no::INT AS rule_no, rule_names[rule_no] AS rule_name,
    count(*) FILTER (list_contains(broken, rule_no)) AS failing_rows,
    count(*) FILTER (broken = [rule_no]) AS only_failing_rows,
    count(*) FILTER (broken[1] = rule_no) AS dropped_rows,
    count(*) FILTER (coalesce(broken[1] > rule_no, true)) AS remaining_rows
FROM (SELECT *, unnest(range(1, 9)) AS rule_no FROM judged_trips)
GROUP BY ALL
