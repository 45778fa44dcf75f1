SELECT * FROM (VALUES
    ('67028', NULL), ('92134', NULL), ('92133', NULL), ('92235', NULL), ('92250', NULL),
    ('J0178', 'originator'), ('J0177', 'originator'), ('J2778', 'originator'),
    ('J2777', 'originator'), ('J0179', 'originator'),
    ('Q5124', 'biosimilar'), ('Q5128', 'biosimilar'), ('Q5147', 'biosimilar'), ('Q5149', 'biosimilar'),
    ('J2781', 'complement'), ('J2782', 'complement')
) codes(hcpcs, drug_class)
