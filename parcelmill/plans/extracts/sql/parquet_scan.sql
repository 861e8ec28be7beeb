SELECT * FROM account_contracts
