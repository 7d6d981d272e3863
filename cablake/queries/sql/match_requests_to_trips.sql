SELECT * FROM ($matches)
