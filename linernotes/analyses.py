"""Registry of analyses that depend only on the four catalogue tables, so they can run on a loaded warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from linernotes.models import genre_rules, neighbours
from linernotes.network import cohesion, collaborations, groups, influence, spreading
from linernotes.network.graph import Network
from linernotes.plans.catalogue import Catalogue
from linernotes.plans.views import TRACK_FOLLOWERS, track_artist_details
from linernotes.quality import (
    artist_names,
    duplicate_artists,
    genre_spellings,
    integrity,
    reissues,
    values,
)
from linernotes.reports import artists, correlations, estimates, genres, tracks, trends

ANALYSES: dict[str, Callable[[Catalogue], DataFrame]] = {
    "track_artist_details": track_artist_details,
    "follower_overcount": integrity.follower_overcount,
    "reissued_tracks": reissues.reissued_tracks,
    "resolve_duplicate_artists": duplicate_artists.resolve,
    "similar_artist_names": lambda catalogue: artist_names.find_similar_names(
        catalogue.current_artists
    ),
    "genre_spellings": lambda catalogue: genre_spellings.find_variant_spellings(
        catalogue.genres
    ),
    "release_date_quality": lambda catalogue: values.release_date_quality(
        catalogue.tracks
    ),
    "audio_feature_outliers": lambda catalogue: values.find_outliers(
        catalogue.current_tracks
    ),
    "current_tracks": lambda catalogue: tracks.current_tracks(
        catalogue.tracks, catalogue.order
    ),
    "rank_by_energy": lambda catalogue: tracks.rank_by_energy(
        catalogue.tracks, catalogue.order
    ),
    "artist_summary": artists.artist_summary,
    "top_tracks_per_artist": artists.top_tracks,
    "artist_active_spells": artists.active_spells,
    "genre_summary": genres.genre_summary,
    "annual_energising_by_genre": genres.most_energetic_by_year,
    "genre_share_by_decade": genres.share_by_decade,
    "danceability_cube": trends.danceability_cube,
    "yearly_audio_trends": lambda catalogue: trends.yearly_audio_trends(
        catalogue.current_tracks
    ),
    "popularity_by_reach": lambda catalogue: trends.popularity_by_reach(
        TRACK_FOLLOWERS.of(catalogue)
    ),
    "feature_correlations": lambda catalogue: correlations.compute_correlations(
        catalogue.current_tracks
    ),
    "approx_feature_quantiles": lambda catalogue: estimates.feature_quantiles(
        catalogue.current_tracks
    ),
    "approx_most_credited_artists": lambda catalogue: estimates.most_credited_artists(
        catalogue.track_artists
    ),
    "artist_collaborations": collaborations.collaborations,
    "collaboration_components": lambda catalogue: groups.connected_components(
        Network.of(catalogue.credits)
    ),
    "artist_communities": lambda catalogue: groups.detect_communities(
        Network.of(catalogue.credits)
    ),
    "artist_influence": lambda catalogue: influence.compute_pagerank(
        Network.of(catalogue.credits)
    ),
    "collaboration_distance": lambda catalogue: spreading.compute_hop_distances(
        Network.of(catalogue.credits)
    ),
    "collaboration_cores": lambda catalogue: cohesion.core_numbers(
        Network.of(catalogue.credits)
    ),
    "collaboration_triangles": lambda catalogue: cohesion.triangles(
        Network.of(catalogue.credits)
    ),
    "similar_tracks": lambda catalogue: neighbours.similar_tracks(
        catalogue.current_tracks
    ),
    "genre_association_rules": lambda catalogue: genre_rules.association_rules(
        catalogue.genres
    ),
}
