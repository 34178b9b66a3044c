-- needs: interaction_matrix
SELECT * FROM interaction_matrix
