SELECT * FROM readmission_flags
