-- uses: label_sets
SELECT dataset, column_name, labels[1] AS true1, labels[2] AS true2,
       guesses[1] AS predicted1, guesses[2] AS predicted2
FROM label_sets
