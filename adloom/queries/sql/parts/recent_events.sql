SELECT * FROM {{events}} WHERE date BETWEEN DATE '2024-01-11' AND DATE '2024-04-09'
