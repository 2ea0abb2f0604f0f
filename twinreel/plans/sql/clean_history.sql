-- uses: cleaned_history
SELECT * FROM cleaned_history
