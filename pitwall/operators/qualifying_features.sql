SELECT * FROM qf
