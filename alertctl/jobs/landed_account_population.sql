-- The stores change where the rows come from, and nothing else.
select * from account_population
