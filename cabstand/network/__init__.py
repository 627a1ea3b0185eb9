"""Graph analyses of the city, with zones as nodes and routes as edges.

Trips are first aggregated to one edge per route. Each algorithm then runs iterative joins until
convergence, materializing its state to the shared directory every few iterations.
"""
