-- needs: wide_places
SELECT * FROM wide_places
