-- The encounters of each standard class in every month of 2024, and in that month a year before.
SELECT name AS encounter_class, printf('2024-%02d', number) AS month,
    count(*) FILTER (year(day) = 2024) AS actual,
    count(*) FILTER (year(day) = 2023) AS year_before
FROM (
    SELECT name, unnest(range(1, 13)) AS number
    FROM (VALUES ('ambulatory'), ('emergency'), ('inpatient'), ('wellness')) AS classes(name)
)
LEFT JOIN {dated_encounters} ON encounter_class = name AND month(day) = number
GROUP BY name, number
