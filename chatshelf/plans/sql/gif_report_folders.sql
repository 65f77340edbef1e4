-- uses: gif_leaderboards
SELECT author, place, uses, markup FROM gif_leaderboards
