SELECT * FROM pin_source
