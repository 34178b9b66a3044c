-- needs: comment_profiles
SELECT * FROM comment_profiles
