SELECT * FROM post_ds
