SELECT * FROM rocket
