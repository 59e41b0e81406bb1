select * from ${control_table 2024-11-07 initial}
