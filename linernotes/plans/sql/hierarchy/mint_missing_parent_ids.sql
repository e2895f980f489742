-- with: minted
SELECT * FROM minted
