"""Graph algorithms for networks whose nodes are connected by shared group membership.

A group of n nodes implies n² edges, so these algorithms operate on memberships and avoid
materializing edges where possible. Iterative algorithms store their state in scratch tables.
"""
