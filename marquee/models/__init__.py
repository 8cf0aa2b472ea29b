"""MLlib models for ratings, genres, audiences, segments and plot themes."""
