hour($1) IN (7, 8, 9, 17, 18, 19)
