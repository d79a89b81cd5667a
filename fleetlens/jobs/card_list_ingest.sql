-- with: cards
SELECT * FROM cards
