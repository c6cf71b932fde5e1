-- A hand-over that loses nothing has the profile of its source.
SELECT * FROM column_profile
