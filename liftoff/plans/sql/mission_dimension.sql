SELECT * FROM mission
