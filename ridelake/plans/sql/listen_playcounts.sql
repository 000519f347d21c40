SELECT "user", artist, playcount FROM listens
