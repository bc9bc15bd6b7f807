WITH compared AS (
    SELECT *, first_value(file_id) OVER by_landing AS model_file_id, first_value(names) OVER by_landing AS model
    FROM file_headers
    WHERE names IS NOT NULL
    WINDOW by_landing AS (PARTITION BY source_id, yyyymm ORDER BY landed_at, file_id)
),
conflicts AS (
    SELECT *, [
        place FOR place IN range(1, greatest(len(names), len(model)) + 1) IF names[place] IS DISTINCT FROM model[place]
    ] AS places
    FROM compared
    WHERE names <> model
)
SELECT file_id, model_file_id, source_id, yyyymm,
       CASE WHEN len(names) <> len(model) THEN 'width'
            WHEN list_sort(names) = list_sort(model) THEN 'reordered'
            ELSE 'renamed' END AS kind,
       places[1]::int AS first_difference, len(places)::int AS differing_positions
FROM conflicts
