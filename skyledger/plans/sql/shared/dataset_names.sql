-- The data sets, each with the word in its file names and the kinds of its fields in order.
SELECT * FROM (VALUES
    ('air', 'air_pollution', ['text', 'time'] || repeat(['number'], 9)),
    ('solar', 'solar_energy', repeat(['integer'], 4) || repeat(['number'], 9) || ['text']),
    ('weather', 'weather', ['text', 'date'] || repeat(['number'], 14))
) AS t(dataset, file_word, kinds)
