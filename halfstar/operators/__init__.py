"""DataFrame operators for ratings, movie catalogues and the tables derived from them.

Unless documented otherwise, operators expect *complete* ratings: rows with non-null ``user_id``,
``movie_id`` and ``rating``. The data may be heavily skewed towards a single user or movie.
"""
