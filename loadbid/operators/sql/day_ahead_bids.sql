WITH $bids
SELECT * FROM bids
