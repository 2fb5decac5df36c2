"""Array and string routines that run inside tasks, each on a piece of data of bounded size."""
