vals[replace(lower(r.left_indicator), ' ', '_')]
    - if(r.right_indicator != '', vals[replace(lower(r.right_indicator), ' ', '_')], coalesce(r.right_value, 0))
