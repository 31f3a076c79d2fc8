SELECT * FROM pre_ds
