SELECT ab_nr AS abrnr, rv_nr AS rahmenvertrag, rv_name AS kundenname FROM framework_contracts
