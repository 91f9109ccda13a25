"""DataFrame -> DataFrame operators of the bid job and its reports."""
