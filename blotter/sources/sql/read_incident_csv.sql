{{csv_records}}
