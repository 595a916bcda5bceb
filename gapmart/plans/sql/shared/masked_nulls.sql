SELECT unnest(['N.A.', 'n.d.', 'ND', '-', '..', 'n.q.', 'N/A', 'NaN', 'None', ''])
