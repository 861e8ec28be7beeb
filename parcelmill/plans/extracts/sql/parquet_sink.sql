SELECT * FROM account_lists
