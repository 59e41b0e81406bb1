select * from control_table where control_risk = 'Timeliness'
