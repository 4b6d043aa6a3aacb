"""End-to-end plans: the leaderboard, top-price and feed jobs over DataFrames."""
