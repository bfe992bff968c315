SELECT * FROM load_dim_date WHERE date_key != 0
