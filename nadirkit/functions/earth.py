"""Physical constants of the Earth models that the jobs use."""

import math

# WGS-72 gravity model, for which published mean elements are fitted.
MU_KM3_S2 = 398600.8
RADIUS_KM = 6378.135
J2 = 0.001082616
J3 = -0.00000253881
J4 = -0.00000165597

# Square root of the gravitational parameter in the orbit model's units (Earth radii and minutes).
KE = 60 / math.sqrt(RADIUS_KM**3 / MU_KM3_S2)

# IERS 2010 reference ellipsoid for geodetic latitude, longitude and altitude.
ELLIPSOID_RADIUS_KM = 6378.1366
ELLIPSOID_FLATTENING = 1 / 298.25642
ELLIPSOID_E2 = ELLIPSOID_FLATTENING * (2 - ELLIPSOID_FLATTENING)

# Mean radius, for great-circle distances and surface areas.
SPHERE_RADIUS_KM = 6371.0
