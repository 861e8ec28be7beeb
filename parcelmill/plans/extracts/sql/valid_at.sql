SELECT * FROM contract_partners WHERE DATE '2024-05-01' BETWEEN gueltig_von AND gueltig_bis
