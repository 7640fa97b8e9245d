SELECT * FROM pad
