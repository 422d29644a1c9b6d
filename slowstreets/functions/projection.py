"""Coordinate conversions as Spark column expressions.

Three systems are involved: longitude/latitude (EPSG:4326), spherical Web Mercator
(EPSG:3857, how layers are stored) and UTM zone 32N on GRS80 (EPSG:25832, where every
length, distance and buffer is measured). All functions build JVM-side expressions, so they
stay inside whole-stage code generation when applied to flat columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator sphere radius in metres.
MERCATOR_RADIUS = 6378137.0

# GRS80 ellipsoid: semi-major axis (m) and flattening.
GRS80_A = 6378137.0
GRS80_F = 1.0 / 298.257222101

# UTM zone 32N: central meridian (degrees), scale on it, false easting and northing (m).
UTM32_LON0 = 9.0
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0


def _krueger_constants(f: float, a: float):
    """Rectifying radius and the forward series coefficients of the transverse Mercator
    projection, expanded to fourth order in the third flattening n (Karney 2011, eq. 35)."""
    n = f / (2.0 - f)
    big_a = a / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0)
    alpha = (
        n / 2.0 - 2.0 * n**2 / 3.0 + 5.0 * n**3 / 16.0 + 41.0 * n**4 / 180.0,
        13.0 * n**2 / 48.0 - 3.0 * n**3 / 5.0 + 557.0 * n**4 / 1440.0,
        61.0 * n**3 / 240.0 - 103.0 * n**4 / 140.0,
        49561.0 * n**4 / 161280.0,
    )
    ecc = 2.0 * math.sqrt(n) / (1.0 + n)
    return big_a, alpha, ecc


def _krueger_inverse_constants(f: float):
    """Coefficients of the inverse series: beta (grid to conformal sphere) and delta
    (conformal to geodetic latitude), to fourth order in n (Karney 2011, eqs. 36 and 26)."""
    n = f / (2.0 - f)
    beta = (
        n / 2.0 - 2.0 * n**2 / 3.0 + 37.0 * n**3 / 96.0 - n**4 / 360.0,
        n**2 / 48.0 + n**3 / 15.0 - 437.0 * n**4 / 1440.0,
        17.0 * n**3 / 480.0 - 37.0 * n**4 / 840.0,
        4397.0 * n**4 / 161280.0,
    )
    delta = (
        2.0 * n - 2.0 * n**2 / 3.0 - 2.0 * n**3 + 116.0 * n**4 / 45.0,
        7.0 * n**2 / 3.0 - 8.0 * n**3 / 5.0 - 227.0 * n**4 / 45.0,
        56.0 * n**3 / 15.0 - 136.0 * n**4 / 35.0,
        4279.0 * n**4 / 630.0,
    )
    return beta, delta


_BIG_A, _ALPHA, _ECC = _krueger_constants(GRS80_F, GRS80_A)
_BETA, _DELTA = _krueger_inverse_constants(GRS80_F)


def lonlat_to_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Degrees to EPSG:3857 metres: x = R*lon, y = R*ln(tan(pi/4 + lat/2))."""
    x = F.radians(lon) * F.lit(MERCATOR_RADIUS)
    y = F.log(F.tan(F.lit(math.pi / 4.0) + F.radians(lat) / 2.0)) * F.lit(MERCATOR_RADIUS)
    return x, y


def mercator_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """EPSG:3857 metres to degrees: lon = x/R, lat = 2*atan(exp(y/R)) - pi/2."""
    lon = F.degrees(x / F.lit(MERCATOR_RADIUS))
    lat = F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(MERCATOR_RADIUS))) - F.lit(math.pi / 2.0))
    return lon, lat


def lonlat_to_utm(lon: Column, lat: Column, lon0: float = UTM32_LON0) -> tuple[Column, Column]:
    """Degrees to transverse Mercator easting/northing on GRS80 (UTM when lon0 is a zone's
    central meridian), by the Krueger series. Sub-millimetre within a zone."""
    phi = F.radians(lat)
    lam = F.radians(lon - F.lit(lon0))
    sin_phi = F.sin(phi)
    # conformal latitude, as its tangent
    t = F.sinh(F.atanh(sin_phi) - F.lit(_ECC) * F.atanh(F.lit(_ECC) * sin_phi))
    xi = F.atan2(t, F.cos(lam))
    eta = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    east = eta
    north = xi
    for j, a_j in enumerate(_ALPHA, start=1):
        east = east + F.lit(a_j) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        north = north + F.lit(a_j) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    k = UTM_K0 * _BIG_A
    return F.lit(UTM_FALSE_EASTING) + F.lit(k) * east, F.lit(UTM_FALSE_NORTHING) + F.lit(k) * north


def utm_to_lonlat(east: Column, north: Column, lon0: float = UTM32_LON0) -> tuple[Column, Column]:
    """Transverse Mercator easting/northing on GRS80 back to degrees (inverse Krueger series)."""
    k = UTM_K0 * _BIG_A
    xi = (north - F.lit(UTM_FALSE_NORTHING)) / F.lit(k)
    eta = (east - F.lit(UTM_FALSE_EASTING)) / F.lit(k)
    xi1, eta1 = xi, eta
    for j, b_j in enumerate(_BETA, start=1):
        xi1 = xi1 - F.lit(b_j) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta1 = eta1 - F.lit(b_j) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    chi = F.asin(F.sin(xi1) / F.cosh(eta1))
    phi = chi
    for j, d_j in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d_j) * F.sin(F.lit(2.0 * j) * chi)
    lam = F.atan2(F.sinh(eta1), F.cos(xi1))
    return F.degrees(lam) + F.lit(lon0), F.degrees(phi)


def utm_to_mercator(east: Column, north: Column, lon0: float = UTM32_LON0) -> tuple[Column, Column]:
    """UTM metres straight to EPSG:3857 metres."""
    lon, lat = utm_to_lonlat(east, north, lon0)
    return lonlat_to_mercator(lon, lat)


def mercator_to_utm(x: Column, y: Column, lon0: float = UTM32_LON0) -> tuple[Column, Column]:
    """EPSG:3857 metres straight to UTM metres (the datum of both is taken as the same)."""
    lon, lat = mercator_to_lonlat(x, y)
    return lonlat_to_utm(lon, lat, lon0)


def sql_mercator_to_utm(xe: str, ye: str, lon0: float = UTM32_LON0, double: str = "D") -> tuple[str, str]:
    """The same conversion as SQL text, for use inside higher-order functions over vertex
    arrays, where Python column objects cannot reach the lambda variables. ``double`` is
    the suffix that marks a double literal in the SQL dialect (empty for DuckDB)."""
    r = MERCATOR_RADIUS
    lon = f"degrees(({xe}) / {r!r})"
    lat = f"degrees(2.0{double} * atan(exp(({ye}) / {r!r})) - {math.pi / 2.0!r})"
    phi = f"radians({lat})"
    lam = f"radians({lon} - {lon0!r})"
    t = f"sinh(atanh(sin({phi})) - {_ECC!r} * atanh({_ECC!r} * sin({phi})))"
    xi = f"atan2({t}, cos({lam}))"
    eta = f"atanh(sin({lam}) / sqrt(1.0{double} + pow({t}, 2)))"
    east = [eta]
    north = [xi]
    for j, a_j in enumerate(_ALPHA, start=1):
        east.append(f"{a_j!r} * cos({2.0 * j!r} * {xi}) * sinh({2.0 * j!r} * {eta})")
        north.append(f"{a_j!r} * sin({2.0 * j!r} * {xi}) * cosh({2.0 * j!r} * {eta})")
    k = UTM_K0 * _BIG_A
    e = f"({UTM_FALSE_EASTING!r} + {k!r} * ({' + '.join(east)}))"
    n = f"({UTM_FALSE_NORTHING!r} + {k!r} * ({' + '.join(north)}))"
    return e, n


def parts_to_utm(parts: str, lon0: float = UTM32_LON0) -> Column:
    """Project a geometry's parts (array of arrays of struct<x, y> in EPSG:3857) to UTM,
    keeping the nesting. Evaluated per row, so no shuffle is needed to keep vertex order.

    The series is evaluated in stages (each stage a struct of the previous one's results),
    so every trigonometric term is computed once per vertex."""
    r = MERCATOR_RADIUS
    stage1 = (f"named_struct('phi', 2.0D * atan(exp(v.y / {r!r})) - {math.pi / 2.0!r}, "
              f"'lam', v.x / {r!r} - radians({lon0!r}))")
    stage2 = (f"named_struct('t', sinh(atanh(sin(a.phi)) - {_ECC!r} * atanh({_ECC!r} * sin(a.phi))), 'lam', a.lam)")
    stage3 = "named_struct('xi', atan2(b.t, cos(b.lam)), 'eta', atanh(sin(b.lam) / sqrt(1.0D + b.t * b.t)))"
    east = ["c.eta"] + [f"{a_j!r} * cos({2.0 * j!r} * c.xi) * sinh({2.0 * j!r} * c.eta)"
                        for j, a_j in enumerate(_ALPHA, start=1)]
    north = ["c.xi"] + [f"{a_j!r} * sin({2.0 * j!r} * c.xi) * cosh({2.0 * j!r} * c.eta)"
                        for j, a_j in enumerate(_ALPHA, start=1)]
    k = UTM_K0 * _BIG_A
    stage4 = (f"named_struct('x', {UTM_FALSE_EASTING!r} + {k!r} * ({' + '.join(east)}), "
              f"'y', {UTM_FALSE_NORTHING!r} + {k!r} * ({' + '.join(north)}))")
    one = (f"transform(transform(transform(transform(p, v -> {stage1}), a -> {stage2}), b -> {stage3}), "
           f"c -> {stage4})")
    return F.expr(f"transform({parts}, p -> {one})")


def parts_to_lonlat(parts: str) -> Column:
    """Project parts from EPSG:3857 to [lon, lat] arrays (GeoJSON coordinate order)."""
    r = MERCATOR_RADIUS
    lon = f"degrees(v.x / {r!r})"
    lat = f"degrees(2.0D * atan(exp(v.y / {r!r})) - {math.pi / 2.0!r})"
    return F.expr(f"transform({parts}, p -> transform(p, v -> array({lon}, {lat})))")
